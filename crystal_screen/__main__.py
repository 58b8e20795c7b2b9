from crystal_screen.cli import main

main()
