"""Jobs that load the star schema and keep stored tables up to date."""
