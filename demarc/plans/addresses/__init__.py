"""Jobs that match address points to boundaries."""
