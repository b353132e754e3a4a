"""Jobs that report on campaign schedules, reach and return on ad spend."""
