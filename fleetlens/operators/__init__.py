"""Reports over exported telemetry, one module per area."""
