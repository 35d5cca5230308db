"""The warehouse's jobs: silver cleansing, the star, reports, exploration, checks."""
