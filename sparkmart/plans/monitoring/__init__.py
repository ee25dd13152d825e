"""Jobs for on-call monitoring of loads and data test runs."""
