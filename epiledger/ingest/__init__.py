"""Jobs that load raw files into tables and keep stored tables up to date."""
