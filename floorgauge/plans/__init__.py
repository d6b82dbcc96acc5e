"""Jobs that load the logs and dimensions and transform them into fact tables."""
