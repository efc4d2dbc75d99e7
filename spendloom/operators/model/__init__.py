"""Transform raw text extracts into the star schema: staging, dimensions and facts."""
