"""Multi-step jobs that build and refresh warehouse tables."""
