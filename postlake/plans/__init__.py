"""Pipeline steps that read from or write to a warehouse: build, merge, embed, search and gold."""
