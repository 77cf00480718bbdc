"""Jobs that modify a warehouse. Each can be rerun after an interruption."""
