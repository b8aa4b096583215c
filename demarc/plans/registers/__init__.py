"""Jobs that clean, link and audit the code registers."""
