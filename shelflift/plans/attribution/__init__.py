"""Jobs that attribute revenue to campaigns."""
