"""End-to-end jobs that compose the operators to plan a run's changes and publish them."""
