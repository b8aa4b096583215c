"""Writers for result tables and exported files."""
