"""DataFrame-to-DataFrame stages of the leaderboard and changelog jobs."""
