"""End-to-end batch jobs. Each reads its inputs and publishes its output as one release."""
