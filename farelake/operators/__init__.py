"""Generic DataFrame operators, independent of the trip and zone domain."""
