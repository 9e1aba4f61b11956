"""Parse landed files into match documents and flatten them into match and delivery rows."""
