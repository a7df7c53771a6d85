SELECT line_no, location, population FROM plain_entries
