"""The table store, the batch loaders and the named jobs over a folder of tables."""
