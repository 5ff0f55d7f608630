"""Customer segmentation and segment-based assortment decisions."""
