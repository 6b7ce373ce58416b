"""Jobs that apply the buy rules and publish the results."""
