"""Source tables, dataset specs, selection files and output-tree listings."""
