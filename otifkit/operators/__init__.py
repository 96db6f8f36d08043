"""DataFrame-to-DataFrame operators of the order-fulfilment model."""
