"""The star schema: four dimensions and the pricing fact table, loaded from open warehouse versions."""
