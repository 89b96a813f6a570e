"""Models trained on shopper behaviour."""
