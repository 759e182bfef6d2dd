"""Page-view log jobs: data quality, sessions, bounces, journeys and visitors."""
