"""Jobs that validate raw inputs before they are loaded."""
