SELECT zone_shapes.*, x, y
FROM zone_shapes LEFT JOIN (FROM ($zone_areas) WHERE area >= 1) USING (shape_id)
