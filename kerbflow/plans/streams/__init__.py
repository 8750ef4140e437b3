"""Entry points that run each streaming job over the exported logs until all input is processed."""
