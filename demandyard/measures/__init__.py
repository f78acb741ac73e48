"""Named business measures that can be evaluated at any grain, under any slicers."""
