"""End-to-end pipelines that build, validate and publish the warehouse, and the weekly refresh that runs them."""
