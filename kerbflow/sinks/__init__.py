"""Output sinks. Every sink is idempotent, so replaying a batch is safe."""
