"""Models trained on earlier rows and evaluated on later ones, with duplicate rows counted once."""
