"""Jobs that measure lift by comparing exposed and organic purchases."""
