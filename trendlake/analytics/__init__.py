"""Video, channel and chart reports, implemented as DataFrame transformations."""
