"""DataFrame transformations that turn raw offers and placemarks into the report."""
