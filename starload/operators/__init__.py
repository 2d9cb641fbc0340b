"""Generic DataFrame operators: checked retypes, key constraints, transforms, sketches."""
