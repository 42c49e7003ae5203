"""Gold tables that supplement the published marts. Inputs are keyed tables unless noted otherwise."""
