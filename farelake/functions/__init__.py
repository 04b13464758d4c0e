"""Row-level column expressions. All use Spark built-ins and support whole-stage codegen."""
