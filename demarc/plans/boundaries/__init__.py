"""Jobs that enrich, dissolve, validate and repair the polygon layer."""
