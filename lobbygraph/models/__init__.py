"""Models trained on player records and match ratings."""
