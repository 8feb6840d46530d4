"""Job entry points that read from and write to the given locations and are safe to rerun after an interruption."""
