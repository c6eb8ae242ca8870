"""The media store: catalogue and sales reports, basket statistics, discounts and recommendations."""
