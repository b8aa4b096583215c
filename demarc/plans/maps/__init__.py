"""Jobs that prepare regions for rendering and for export to other mapping tools."""
