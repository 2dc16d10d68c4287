"""Ad click analytics with click fraud filtering."""
