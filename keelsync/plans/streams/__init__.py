"""Plans that run each streaming job across a restart."""
