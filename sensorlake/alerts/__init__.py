"""Alert analytics: episodes, risk transitions, corroboration and spatial spread."""
