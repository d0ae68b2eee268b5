"""Gold layer: daily zone and sensor marts, and the history export built from them."""
