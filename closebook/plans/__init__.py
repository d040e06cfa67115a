"""Business logic as DataFrame transformations that do not publish any output."""
