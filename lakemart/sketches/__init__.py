"""Small, mergeable sketches for metrics that would shuffle every key if computed exactly."""
