"""Table definitions for the operational sources and the star schema."""
