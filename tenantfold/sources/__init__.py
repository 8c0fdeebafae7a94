"""Reading and writing table folders."""
