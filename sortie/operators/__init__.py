"""DataFrame-to-DataFrame operators over telemetry frames and manifests."""
