"""The purchase-order detail view and the standard reports that read it."""
