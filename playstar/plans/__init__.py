"""Table builders and reports over staged events and songs (pure DataFrame -> DataFrame)."""
