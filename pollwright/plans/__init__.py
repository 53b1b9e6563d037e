"""Jobs defined in JSON as ordered lists of named steps, and their launcher."""
