SELECT * FROM faithful_exports
