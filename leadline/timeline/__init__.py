"""The stage timeline: target, actual and final dates for every workflow stage of every order line."""
