"""Table-level jobs of the CDM build, each a pure DataFrame -> DataFrame function."""
