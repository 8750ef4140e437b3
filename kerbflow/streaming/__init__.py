"""Long-running streaming jobs. Each ``start_...`` function returns a running ``StreamingQuery``."""
