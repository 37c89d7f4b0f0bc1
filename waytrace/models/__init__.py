"""Models that are trained on tracks, saved, and applied to other tracks."""
