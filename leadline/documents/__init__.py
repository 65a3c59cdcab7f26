"""Shipping documents: a packing list (PL) and a commercial invoice (CI) for each batch."""
