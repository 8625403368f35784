"""Jobs over a folder of landed feed tables: each takes the Spark session and
the folder (plus optional parameters) and returns a lazy DataFrame; the layer
writers and the full run write under the lake folder."""
