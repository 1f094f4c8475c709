"""Reading inputs, persisting intermediate results and publishing outputs."""
