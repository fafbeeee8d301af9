"""DataFrame transformations that turn raw staged data into audit documents."""
