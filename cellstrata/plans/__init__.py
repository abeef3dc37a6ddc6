"""End-to-end pipelines that orchestrate the jobs, and drills for failure recovery and resets."""
