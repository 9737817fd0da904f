"""Named jobs and queries over a delivery folder."""
