"""DataFrame operators: preparation, profiling, quality, sketches, models, recommendation,
evaluation, session telemetry and content features."""
